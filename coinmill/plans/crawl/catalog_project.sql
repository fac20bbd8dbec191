-- uses: catalog_fields(crawled_entries)
SELECT * EXCLUDE (doc) FROM catalog_fields
