WITH chosen_lines AS ({{complete_lines}})
{{key_metrics}}
