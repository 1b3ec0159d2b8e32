SELECT * FROM snapshot_delta
