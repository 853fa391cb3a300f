SELECT high_school, round_even(sum(class_rank) / count(class_rank) * 100, 0) / 100 AS mean_rank,
       round_even(sum(offer_flag) / count(offer_flag) * 100, 0) / 100 AS offers
FROM applications
GROUP BY high_school
