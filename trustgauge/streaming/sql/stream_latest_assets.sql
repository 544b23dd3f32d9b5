-- uses: latest_assets
SELECT * FROM latest_assets
