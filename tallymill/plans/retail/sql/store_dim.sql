SELECT s_suppkey AS store_id, s_name AS store_name, s_nationkey AS city_id FROM supplier
