-- uses: site_detail
WITH detail AS (SELECT * FROM site_detail)
SELECT * FROM {{summary_of_detail}}
