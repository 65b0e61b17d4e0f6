SELECT band, uses, rank_no, split_part(bigram, ' ', 1) AS first_word,
    bigram[length(first_word) + 2:] AS second_word
FROM ({{review_top_bigrams}})
