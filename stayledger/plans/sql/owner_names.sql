-- Owner texts after the three rewrites, title-cased letter by letter.
WITH rewritten AS (
    SELECT record_id,
        regexp_replace(nullif(owner_raw, ''), '(.+) & .+', '\1', 'g') AS first_owner,
        regexp_replace(first_owner,
            replace('(\w+), (\w+ \w{2,}) \w+, \w+ \w{2,}', '\w', '[\pL\pN_]'),
            '\1, \2', 'g') AS first_person,
        regexp_replace(first_person,
            replace('^(\w+), (\w+(?: \w{2,})?)(?: [A-Z])?(?:, JR)?$', '\w', '[\pL\pN_]'),
            '\2 \1') AS name
    FROM parcels
)
SELECT record_id,
    regexp_replace(array_to_string(list_transform(string_split(name, ''), lambda letter, place:
        if(lower(name[place - 1]) <> upper(name[place - 1]), lower(letter), upper(letter))
    ), ''), ' Llc$', ' LLC') AS owner_name
FROM rewritten
