"""DuckDB SQL equivalents of the training queries that do not require iterative fitting."""

CLIENT_SPLITS = """
SELECT client_id, churned,
       CASE WHEN ('0x' || md5('42:test:' || client_id)[:8])::BIGINT % 100 >= 80 THEN 'test'
            WHEN ('0x' || md5('42:validation:' || client_id)[:8])::BIGINT % 100 >= 80 THEN 'validation'
            ELSE 'train' END AS split_name
FROM training_features
"""
