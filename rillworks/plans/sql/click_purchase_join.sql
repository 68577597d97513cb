SELECT click.user_id, click.event_id AS click_id, click.ts AS click_ts,
    purchase.event_id AS purchase_id, purchase.ts AS purchase_ts
FROM events click JOIN events purchase ON click.user_id = purchase.user_id
    AND purchase.ts BETWEEN click.ts AND click.ts + INTERVAL 6 HOUR
WHERE click.event_type = 'click' AND purchase.event_type = 'purchase'
