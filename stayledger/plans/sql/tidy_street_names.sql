-- Every street name of a listing, an edit or a permit with its tidy form.
SELECT street_name, array_to_string(list_append(words[:-2], coalesce(MAP {
    'STREET': 'ST', 'AVENUE': 'AVE', 'ROAD': 'RD', 'DRIVE': 'DR',
    'LANE': 'LN', 'COURT': 'CT', 'TERRACE': 'TER', 'BOULEVARD': 'BLVD'
}[words[-1]], words[-1])), ' ') AS name
FROM (
    SELECT street_name, regexp_extract_all(replace(upper(street_name), '.', ''), '[^ ]+') AS words
    FROM (
        SELECT street_name FROM registry_rows
        UNION SELECT street_name FROM registry_edits
        UNION SELECT street_name FROM permits))
WHERE len(words) > 0
