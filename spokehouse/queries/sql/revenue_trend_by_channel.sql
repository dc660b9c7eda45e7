WITH spread AS (
    SELECT ride_date, if(channel = 'app', price, 0) AS by_app, if(channel = 'kiosk', price, 0) AS by_kiosk,
           if(channel = 'corporate', price, 0) AS by_corporate,
           if(channel IN ('app', 'kiosk', 'corporate'), 0, price) AS by_other
    FROM rental_facts
)
SELECT ride_date, ifnull(as_money(by_app), 0) AS app, ifnull(as_money(by_kiosk), 0) AS kiosk,
       ifnull(as_money(by_corporate), 0) AS corporate, ifnull(as_money(by_other), 0) AS other
FROM spread
GROUP BY ALL
