-- The entries for a relation `words`, found by reducing each word to its base forms.
WITH endings (pos, place, ending, replacement) AS (VALUES
    ('n', 1, 's', ''), ('n', 2, 'ses', 's'), ('n', 3, 'ves', 'f'), ('n', 4, 'xes', 'x'),
    ('n', 5, 'zes', 'z'), ('n', 6, 'ches', 'ch'), ('n', 7, 'shes', 'sh'), ('n', 8, 'men', 'man'),
    ('n', 9, 'ies', 'y'),
    ('v', 1, 's', ''), ('v', 2, 'ies', 'y'), ('v', 3, 'es', 'e'), ('v', 4, 'es', ''),
    ('v', 5, 'ed', 'e'), ('v', 6, 'ed', ''), ('v', 7, 'ing', 'e'), ('v', 8, 'ing', ''),
    ('a', 1, 'er', ''), ('a', 2, 'est', ''), ('a', 3, 'er', 'e'), ('a', 4, 'est', 'e')
),
candidates AS (
    SELECT word, unnest(['n', 'v', 'a', 'r']) AS pos, 0 AS place, word AS lemma FROM words
    UNION ALL
    SELECT word, pos, 1, lemma FROM words JOIN irregular USING (word)
    UNION ALL
    SELECT word, pos, place, left(word, length(word) - length(ending)) || replacement
    FROM words
    JOIN endings ON ends_with(word, ending)
    ANTI JOIN irregular USING (word, pos)
)
SELECT word, lemma, pos, score::DECIMAL(18, 6) AS score
FROM candidates
JOIN (${first_sense}) USING (lemma, pos)
QUALIFY row_number() OVER (PARTITION BY word ORDER BY instr('nvar', pos), place, lemma) = 1
