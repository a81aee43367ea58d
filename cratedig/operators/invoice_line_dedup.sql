SELECT DISTINCT ON (invoice_line_id) * FROM invoice_line
