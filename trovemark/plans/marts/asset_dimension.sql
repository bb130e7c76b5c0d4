SELECT md5(asset_id) AS asset_sk, *
FROM ${settled_snapshots}
QUALIFY last_updated = max(last_updated) OVER (PARTITION BY asset_id)
