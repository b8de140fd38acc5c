-- The catalogs that an audit covers by default.
SELECT catalog_name FROM info_catalogs WHERE catalog_name NOT IN ('system', 'samples')
