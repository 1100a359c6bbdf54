"""Reference SQL for the table declarations (DuckDB dialect): the declared
columns equal the stored tables' columns, with DuckDB's type names mapped to
Spark SQL's."""

_NINE = ("geolocation", "customers", "sellers", "products", "product_category_translation",
         "shop_orders", "order_items", "order_payments", "order_reviews")

REGISTER_TABLES_SQL = f"""
SELECT table_name, CAST(ordinal_position AS INTEGER) AS position, column_name,
       CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
                      WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double'
                      WHEN 'TIMESTAMP' THEN 'timestamp_ntz' WHEN 'DATE' THEN 'date'
                      ELSE lower(replace(data_type, ' ', '')) END AS data_type
FROM information_schema.columns
WHERE table_name IN ({", ".join(f"'{t}'" for t in _NINE)})
"""
