-- uses: itemset_counts
SELECT items, len(items)::INT AS item_count, basket_count, basket_count / baskets AS support
FROM itemset_counts
WHERE basket_count * 5 >= baskets
