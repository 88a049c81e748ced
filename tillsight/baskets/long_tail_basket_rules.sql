-- uses: rule_counts
SELECT antecedents, consequents, basket_count, s AS support,
       basket_count / antecedent_count AS confidence, confidence / c AS lift
FROM rule_counts
WHERE basket_count * 500 >= baskets AND basket_count >= 10
