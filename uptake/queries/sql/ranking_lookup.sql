SELECT snapshot_id, target_id, 'stats/social/distrowatch/' || org AS topic, rank, hits, ts
FROM ranking_winners
WHERE rank IS NOT NULL AND hits IS NOT NULL
