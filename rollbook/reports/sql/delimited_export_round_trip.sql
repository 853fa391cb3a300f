SELECT unnest(['csv', 'tsv']) AS file_format, * FROM item_maps
