SELECT regexp_replace(name, '^billingAccounts/', '') AS billing_account_id,
       displayName AS display_name,
       TIMESTAMPTZ '2027-01-01 09:30:00+00' AS refreshed_at
FROM billing_accounts
