-- Brand words of the payment categories.
SELECT category_id, profile_id, w AS word
FROM (SELECT category_id, profile_id, unnest(string_split(brand_words, '|')) AS w FROM categories WHERE kind = 'PAY')
WHERE w <> '' AND w <> 'NA'
