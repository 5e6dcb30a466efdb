-- What screen_transactions must return, in DuckDB SQL. The tests compare the two.
WITH judged AS (
    SELECT transaction_id, card_id, amount,
           transaction_type IN ('PURCHASE', 'CASH_WITHDRAWAL', 'CASH_ADVANCE') AND t.status <> 'DECLINED' AS spends,
           CASE WHEN length(authorization_code) > 20 OR length(external_reference) > 100
                  OR length(original_currency) > 3 OR length(billing_currency) > 3 OR length(merchant_name) > 255
                  OR length(merchant_id) > 50 OR length(merchant_category_code) > 4 OR length(merchant_city) > 100
                  OR length(merchant_country) > 2 OR length(decline_reason) > 100 OR installments NOT BETWEEN 1 AND 24
                  OR transaction_type NOT IN ('PURCHASE', 'REFUND', 'CASH_WITHDRAWAL', 'BALANCE_LOAD', 'FEE',
                                              'REVERSAL', 'CHARGEBACK', 'INTEREST', 'CASH_ADVANCE')
                  OR t.status NOT IN ('AUTHORIZED', 'POSTED', 'REVERSED', 'DECLINED', 'CANCELLED', 'DISPUTED')
                    THEN 'INVALID_VALUE'
                WHEN cards.status IS NULL OR account_id NOT IN (SELECT account_id FROM card_accounts)
                    THEN 'UNKNOWN_REFERENCE'
                WHEN amount <= 0 AND transaction_type NOT IN ('REVERSAL', 'REFUND') THEN 'AMOUNT_NOT_POSITIVE'
                WHEN spends AND cards.status <> 'ACTIVE' THEN 'CARD_NOT_ACTIVE'
                WHEN spends AND amount > single_transaction_limit THEN 'EXCEEDS_SINGLE_TRANSACTION_LIMIT'
           END AS error_reason
    FROM card_transactions t LEFT JOIN cards USING (card_id) LEFT JOIN card_limits USING (card_id)
)
SELECT transaction_id, card_id, amount, error_reason IS NULL AS accepted, error_reason,
       CASE error_reason WHEN 'AMOUNT_NOT_POSITIVE' THEN 51000 WHEN 'CARD_NOT_ACTIVE' THEN 51001
                         WHEN 'EXCEEDS_SINGLE_TRANSACTION_LIMIT' THEN 51002 END AS error_code
FROM judged
