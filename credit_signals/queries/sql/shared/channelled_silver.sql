-- Clean silver with each transaction's month and payment channel.
SELECT *, strftime(event_date, '%Y-%m') AS event_month,
    CASE WHEN regexp_full_match(transaction_type, ' *[a-zA-Z]+ *')
          AND upper(trim(transaction_type)) IN ('UPI', 'CARD', 'NETBANKING', 'ATM')
         THEN upper(trim(transaction_type)) ELSE 'OTHER' END AS channel
FROM ${clean_transactions}
