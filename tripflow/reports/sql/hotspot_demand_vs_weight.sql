WITH named AS (
    SELECT hotspot, sum(weight) AS weight, (SELECT count(*) FROM rides WHERE pickup_zone = hotspot) AS pickups
    FROM (${exact_hotspots})
    GROUP BY hotspot
)
SELECT hotspot, pickups, weight / sum(weight) OVER () AS expected_share,
       pickups / nullif(sum(pickups) OVER (), 0) AS observed_share, observed_share / expected_share AS demand_ratio
FROM named
