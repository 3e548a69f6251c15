-- uses: latest_overall
SELECT * EXCLUDE (category) FROM latest_overall
