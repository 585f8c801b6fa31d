SELECT cs_owner, email, routed, accounts, n_alto FROM owner_addresses JOIN report_headline USING (cs_owner)
