WITH chosen_lines AS ({{selected_lines}})
{{key_metrics}}
