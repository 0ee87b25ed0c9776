-- uses: document_words
WITH sources AS (
    SELECT source, sum(len(words))::BIGINT AS source_size,
           [5, 2, 1][1 + (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3] AS weight
    FROM document_words GROUP BY source
), levels AS (
    -- What a unit of weight would get if exactly the sources before this one had stopped at twice their size.
    SELECT (1.5::DOUBLE * sum(source_size) OVER () - 2 * coalesce(sum(source_size) OVER earlier, 0))
           / (sum(weight) OVER () - coalesce(sum(weight) OVER earlier, 0)) AS level
    FROM sources
    WINDOW earlier AS (ORDER BY source_size / weight, source ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), planned AS (
    SELECT doc_id, len(words) AS size, source_size, least(2 * source_size, weight * level) AS target,
           sources.source, coalesce(target / nullif(source_size, 0), 0) AS rate,
           ('0x' || md5('0:' || doc_id)[:13])::BIGINT / 16 ** 13 AS draw,
           (floor(rate) + (draw < rate % 1)::INTEGER)::INTEGER AS copies
    FROM document_words JOIN sources ON document_words.source IS NOT DISTINCT FROM sources.source,
         (SELECT max(level) AS level FROM levels)
)
SELECT doc_id, size, source_size, target, size * copies AS taken, source, copies::BIGINT AS copies FROM planned
