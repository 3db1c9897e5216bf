SELECT line_id, feed, drop_date, [reason FOR reason IN [
           CASE WHEN end_date IS NULL THEN 'bad_end' END,
           CASE WHEN list_count([precio_kwh, precio_potencia, tarifa_cargo]) > list_count([kwh, power, charge])
                THEN 'bad_price' END,
           CASE WHEN report_date IS NULL THEN 'bad_report_date' END,
           CASE WHEN start_date IS NULL THEN 'bad_start' END,
           CASE WHEN end_date < start_date THEN 'end_before_start' END,
           CASE WHEN coalesce(precio_kwh, precio_potencia, tarifa_cargo) IS NULL THEN 'no_price' END,
           CASE WHEN ctry_cd IS NULL THEN 'unknown_country' END,
           CASE WHEN short_name IS NULL THEN 'unknown_supplier' END
       ] IF reason IS NOT NULL] AS reasons
FROM lines WHERE len(reasons) > 0
