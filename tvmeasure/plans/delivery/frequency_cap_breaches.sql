-- Per campaign, the impressions that were a viewer's fourth or later within 24 hours.
-- uses: impression_events
WITH tallies AS (
    SELECT campaign_id, viewer, count(*) AS tally
    FROM impression_events this JOIN impression_events other USING (campaign_id, viewer)
    WHERE (other.event_ts, other.event_id) <= (this.event_ts, this.event_id)
      AND other.event_ts > this.event_ts - INTERVAL 24 HOUR
    GROUP BY campaign_id, viewer, this.event_id
)
SELECT campaign_id, count(*) AS impressions, count(*) FILTER (tally > 3) AS over_cap,
       count(DISTINCT viewer) FILTER (tally > 3) AS viewers_over_cap, max(tally) AS peak_frequency
FROM tallies
GROUP BY campaign_id
