-- uses: adjustment_payloads
SELECT * EXCLUDE (sync_mode) FROM adjustment_payloads WHERE sync_mode = 'changed'
