SELECT url, nullif(regexp_extract(url, '/inst/([^/]+)/', 1), '') AS campus,
       nullif(regexp_extract(url, 'Err(?:code)?=([^&]*)', 1), '') AS error_code
FROM portal_pages
