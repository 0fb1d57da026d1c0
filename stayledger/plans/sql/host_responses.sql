-- The host in each distinct usable detail response.
WITH responses AS (
    SELECT DISTINCT ON (lookup_id) lookup_id, listing_id, fetched_at,
        CASE WHEN json_valid(body)
            THEN json_extract(body, '$.data.presentation.stayProductDetailPage.sections')
        END AS content
    FROM detail_pages
)
SELECT lookup_id, listing_id, fetched_at,
    nullif(list_filter(
        json_extract(content, '$.sbuiData.sectionConfiguration.root.sections[*]'),
        lambda section: (section ->> '$.sectionId') = 'HOST_OVERVIEW_DEFAULT'
    )[1] ->> '$.loggingData.eventData.pdpContext.hostId', '') AS host_id,
    nullif(list_filter(
        json_extract(content, '$.sections[*]'),
        lambda section: (section ->> '$.sectionId') = 'MEET_YOUR_HOST'
    )[1] ->> '$.section.cardData.name', '') AS host_name
FROM responses WHERE json_type(content) = 'OBJECT'
