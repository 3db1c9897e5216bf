SELECT feed, expired_count, 'OUT OF DATE' AS msg, 200 AS status_code, [line.line_id FOR line IN results] AS line_ids,
       to_json({'Msg': 'OUT OF DATE', 'statusCode': 200, 'results': results})::VARCHAR AS payload
FROM (
    SELECT feed, count(*) AS expired_count,
           list(struct_pack(line_id, proveedor, categoria, tipo_de_cargo, consumo, end_date)
                ORDER BY end_date, line_id)[:1000] AS results
    FROM current_lines WHERE end_date <= DATE '2024-03-31' GROUP BY feed
)
