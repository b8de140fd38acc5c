SELECT unnest(string_split('main,system, sandbox,retired_mart,main', ',')) AS catalog_name
