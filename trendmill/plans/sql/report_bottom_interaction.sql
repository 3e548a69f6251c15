-- uses: latest_overall
SELECT row_number() OVER (ORDER BY user_interaction ASC NULLS FIRST, video_id NULLS FIRST)::INTEGER
           AS place, *
FROM (SELECT *, views::BIGINT + likes + dislikes + comment_count AS user_interaction
      FROM latest_overall)
QUALIFY place <= 3
