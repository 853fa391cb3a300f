SELECT *, 'N' AS checked, NULL::VARCHAR AS comments FROM item_maps
