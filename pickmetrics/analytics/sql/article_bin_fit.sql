-- uses: accepted_picks
WITH homes AS (
    SELECT article_id, area, rack, bin, count(DISTINCT pick_date) AS days
    FROM accepted_picks
    WHERE article_id <> '' AND area <> '' AND rack <> '' AND bin <> ''
    GROUP BY article_id, area, rack, bin
    QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY days DESC, area, rack, bin) = 1
), packs AS (
    SELECT article_id, max(pack_volume) AS pack_volume
    FROM article_master
    WHERE company = '002' AND group_code = '999' AND isfinite(pack_volume) AND pack_volume > 0
    GROUP BY ALL
), sizes AS (
    SELECT area, rack, bin, min(capacity) AS capacity
    FROM storage_bins
    WHERE isfinite(capacity) AND capacity >= 0
    GROUP BY ALL
)
SELECT article_id, area, rack, bin, days, pack_volume, capacity, pack_volume <= capacity AS fits
FROM homes LEFT JOIN packs USING (article_id) LEFT JOIN sizes USING (area, rack, bin)
