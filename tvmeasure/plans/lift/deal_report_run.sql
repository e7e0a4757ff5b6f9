-- Per deal, a summary of its qualifier, campaigns, metadata and lift.
-- uses: lift_report, campaign_metadata
SELECT deal_id, qualifier,
       (SELECT count(*) FROM deal_campaign_ids c WHERE c.deal_id = q.deal_id) AS campaigns,
       (SELECT count(*) FROM campaign_metadata m WHERE m.deal_id = q.deal_id) AS metadata_rows,
       universe, converters, reach, lift
FROM lookback_qualifier q JOIN lift_counts USING (deal_id) JOIN lift_report USING (deal_id, reach)
