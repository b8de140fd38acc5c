-- Each page once, with the list of its records; null for a bad page.
SELECT * EXCLUDE (body),
       CASE WHEN json_valid(body) THEN
           CASE WHEN json_type(body) = 'OBJECT' THEN json_extract(body, '$.Resources[*]') END
       END AS resources
FROM (SELECT DISTINCT * FROM dir_pages)
