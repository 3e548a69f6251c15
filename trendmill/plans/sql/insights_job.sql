-- uses: report_top_interaction, report_bottom_interaction, report_category_yearly
-- uses: report_like_ratio_monthly, report_category_monthly, report_top_channels
-- uses: report_top_categories, report_top_videos
SELECT 'top3UserInteraction' AS report_id, 'user_interaction' AS section,
       NULL::VARCHAR AS group_key, place, video_id AS entity, NULL::VARCHAR AS category,
       user_interaction::DOUBLE AS metric
FROM report_top_interaction
UNION ALL
SELECT 'bottom3UserInteraction', 'user_interaction', NULL, place, video_id, NULL, user_interaction
FROM report_bottom_interaction
UNION ALL
SELECT 'top3ByCategoryYearly', section, category_id, place, video_id, category,
       CASE section WHEN 'views' THEN views WHEN 'comment_count' THEN comment_count
                    WHEN 'likes' THEN likes ELSE user_interaction END
FROM report_category_yearly
UNION ALL
SELECT 'top3LikesDislikesRatioMonthly', section, strftime(trending_date, '%Y-%m'), place, video_id,
       NULL, like_dislike_ratio
FROM report_like_ratio_monthly
UNION ALL
SELECT 'top3ByCategoryMonthly', section, category_id, place, video_id, category,
       CASE section WHEN 'views' THEN views WHEN 'likes' THEN likes ELSE dislikes END
FROM report_category_monthly
UNION ALL
SELECT 'top3Channels', section, NULL, place, channel_title, NULL,
       CASE section WHEN 'total_views' THEN total_views
                    WHEN 'total_comment_count' THEN total_comment_count
                    ELSE like_dislike_ratio END
FROM report_top_channels
UNION ALL
SELECT 'top3Categories', section, NULL, place, category_id, category,
       CASE section WHEN 'total_views' THEN total_views
                    WHEN 'total_comment_count' THEN total_comment_count
                    ELSE like_dislike_ratio END
FROM report_top_categories
UNION ALL
SELECT 'top3Videos', section, NULL, place, video_id, NULL, metric FROM report_top_videos
