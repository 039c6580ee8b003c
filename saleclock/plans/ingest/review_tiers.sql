SELECT * FROM (VALUES
    ('Terrible', -2147483648, 29), ('Poor', 30, 49), ('Mixed', 50, 69), ('Good', 70, 84),
    ('Excellent', 85, 2147483647)
) tiers(review_tier, lowest_score, highest_score)
