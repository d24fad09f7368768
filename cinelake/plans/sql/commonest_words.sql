SELECT * FROM {{tagline_word_counts}} ORDER BY count DESC, word LIMIT 30
