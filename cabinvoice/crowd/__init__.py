"""Label aggregation and annotator quality analysis for crowdsourced judgements."""
