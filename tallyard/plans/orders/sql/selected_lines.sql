SELECT * FROM ({{order_line_model}})
WHERE order_date BETWEEN DATE '2016-07-01' AND DATE '2017-07-31'
    AND segment IN ('Consumer', 'Corporate')
    AND sales_region IN ('West', 'East')
    AND category IN ('Furnishing', 'Technology')
