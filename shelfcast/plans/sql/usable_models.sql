-- The stored models without a null, an unknown feature or a tree that has not one leaf for each way through it.
SELECT * FROM forecast_models
WHERE bias IS NOT NULL AND len(trees) = len(list_filter(trees, lambda tree:
    len(tree.leaves) = pow(2, len(tree.splits))
    AND list_count(tree.leaves) = len(tree.leaves)
    AND len(tree.splits) = len(list_filter(tree.splits, lambda split: split.border IS NOT NULL AND split.feature IN (
        'mean_7', 'mean_28', 'mean_112', 'promo_type', 'promo_day', 'discount',
        'weekday', 'holiday', 'before_holiday', 'stock_qty')))))
