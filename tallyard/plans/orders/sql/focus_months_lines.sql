SELECT * FROM ({{dated_lines}}) WHERE order_date BETWEEN DATE '2016-07-01' AND DATE '2017-07-31'
