WITH states AS (
    SELECT account_id, process_date, if(behavioral_stress_flag = 1, 'stressed', 'normal') AS state
    FROM ${daily_stress} WHERE process_date = last_day(process_date)
), moves AS (
    SELECT from_date, coalesce(before.state, 'absent') AS from_state, coalesce(after.state, 'absent') AS to_state,
        count(*) AS accounts
    FROM (SELECT *, process_date AS from_date FROM states) AS before
    FULL JOIN (SELECT *, last_day(process_date - INTERVAL 1 MONTH) AS from_date FROM states) AS after
        USING (account_id, from_date)
    WHERE from_date BETWEEN '2023-07-31' AND '2023-11-30' GROUP BY ALL
)
SELECT *, accounts / sum(accounts) OVER (PARTITION BY from_date, from_state) AS from_share FROM moves
