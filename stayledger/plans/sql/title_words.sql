-- The merged listings whose titles have four or more distinct words.
-- uses: registry_merge
SELECT *, list_sort(list_distinct(regexp_extract_all(lower(title), '[\pL\p{Nd}]+'))) AS words
FROM registry_merge WHERE len(words) >= 4
