SELECT * FROM {{catalog_links}} JOIN {{first_clean_records}} USING (id)
