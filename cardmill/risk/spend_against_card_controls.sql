-- What spend_against_card_controls must return, in DuckDB SQL. The tests compare the two.
WITH spend AS (
    SELECT *, (SELECT last(new_status ORDER BY changed_at, history_id) FROM card_status_history h
               WHERE h.card_id = t.card_id AND changed_at <= authorized_at) AS status_then
    FROM card_transactions t
    WHERE transaction_type IN ('PURCHASE', 'CASH_WITHDRAWAL', 'CASH_ADVANCE') AND status <> 'DECLINED'
)
SELECT transaction_id, card_id, authorized_at, amount, status_then,
       status_then IS DISTINCT FROM 'ACTIVE' AS not_active,
       expiry_month BETWEEN 1 AND 12 AND expiry_year BETWEEN 1753 AND 9999
           AND year(authorized_at) * 12 + month(authorized_at) >= expiry_year::INT * 12 + expiry_month AS past_expiry,
       is_online AND NOT is_online_enabled AS online_off,
       spend.is_contactless AND NOT cards.is_contactless AS contactless_off,
       spend.is_international AND NOT cards.is_international AS international_off
FROM spend JOIN cards USING (card_id)
WHERE not_active OR past_expiry OR online_off OR contactless_off OR international_off
