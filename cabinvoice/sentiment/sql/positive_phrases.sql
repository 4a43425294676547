-- The phrases that signal praise.
['best flight', 'excellent', 'good service', 'highly recommend', 'outstanding', 'satisfied',
 'thank you']
