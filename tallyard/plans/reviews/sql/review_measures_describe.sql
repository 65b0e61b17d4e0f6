WITH described_values AS ({{review_measures}})
{{descriptive_statistics}}
