SELECT unnest(['main', 'sandbox']) AS catalog_name
