-- Each measurable id's arm, drawn from the first 48 bits of its salted SHA-256 hash.
-- uses: window_universe
SELECT audience_id,
       if(('0x' || sha256('holdout:' || audience_id)[:12])::BIGINT / pow(2, 48) < 0.1,
          'holdout', 'target') AS arm
FROM window_universe
