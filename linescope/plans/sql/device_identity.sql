-- Device model, serial and SHA-256 of the MAC as stored.
SELECT subscriber_id, device_model, device_serial, sha256(device_mac) AS mac_sha256 FROM subscribers
