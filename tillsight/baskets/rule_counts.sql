-- Every split of a counted set that has a lift of at least 1, with the supports of its sides.
-- uses: itemset_counts
SELECT one.items AS antecedents, two.items AS consequents, whole.basket_count, whole.baskets,
       one.basket_count AS antecedent_count, one.basket_count / whole.baskets AS a,
       two.basket_count / whole.baskets AS c, whole.basket_count / whole.baskets AS s
FROM itemset_counts AS whole
JOIN itemset_counts AS one ON list_has_all(whole.items, one.items)
JOIN itemset_counts AS two
  ON two.items = [item FOR item IN whole.items IF NOT list_contains(one.items, item)]
WHERE whole.basket_count * whole.baskets >= one.basket_count * two.basket_count
