"""DataFrame -> DataFrame operators: header layout, harmonisation,
cleansing and deduplication, warehouse models and respondent linking."""
