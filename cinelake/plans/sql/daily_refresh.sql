WITH movies_raw AS MATERIALIZED {{delivered_catalog}}
SELECT * FROM {{published_rows}}
