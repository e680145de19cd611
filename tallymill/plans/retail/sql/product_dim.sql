SELECT p_partkey AS product_id, p_name AS description, p_size::VARCHAR AS size, p_retailprice AS price FROM part
