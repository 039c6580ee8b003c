SELECT months.release_month::INTEGER AS release_month, count(game_id) AS releases,
    count(*) FILTER (release_year = 2024) AS releases_2024
FROM range(1, 13) months(release_month) LEFT JOIN {{catalog_games}} USING (release_month)
GROUP BY ALL
