-- The status lookup plus the standard rows whose id it lacks.
WITH seed(id, name, status, src) AS (VALUES
    (-1, 'Неопределено', 'Неопределено', 'DEFAULD'), (1, 'complete', 'delivered', 'WB'), (2, 'complete', 'sold', 'WB'),
    (3, 'complete', 'cancelled', 'WB'), (4, 'cancel', 'canceled', 'WB'), (5, 'complete', 'returning', 'WB'),
    (6, 'in_process', 'cancelled', 'WB'), (7, 'complete', 'canceled_by_client', 'WB'), (8, 'complete', 'sorted', 'WB'),
    (9, 'new', 'canceled_by_client', 'WB'), (10, 'complete', 'canceled', 'WB'), (11, 'complete', 'defect', 'WB'),
    (12, 'complete', 'ready_for_pickup', 'WB'), (13, 'new', 'declined_by_client', 'WB'), (14, 'complete', 'waiting', 'WB'),
    (15, 'delivered', 'delivered', 'OZON'), (16, 'cancelled', 'cancelled', 'OZON'), (17, 'delivering', 'delivering', 'OZON'),
    (18, 'awaiting_packaging', 'awaiting_packaging', 'OZON'))
SELECT id, name, status, src FROM order_types
UNION ALL
SELECT id::BIGINT, name, status, src FROM seed WHERE id NOT IN (SELECT id FROM order_types)
