SELECT unit_id, institution_name, unnest(CASE
    WHEN institution_name = 'Orvanmere University-Main Campus' THEN ['peers', 'other']
    WHEN institution_name IN (SELECT label FROM lookups WHERE list_name = 'state_peer') THEN ['peers']
    ELSE ['other'] END) AS peer_group
FROM institution_panel
