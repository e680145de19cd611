-- Both checks of the surrounding statement's "report", with a row per measure.
FROM (SELECT month, 'selfcheck' AS check_name, email, unnest(['primary', 'promotion']) AS measure,
             unnest([primary_difference, promotion_difference]) AS difference
      FROM ${selfcheck_of_report}
      UNION ALL
      SELECT month, 'detail', email,
             unnest(['primary_increased', 'promotion_increased', 'primary_decreased', 'promotion_decreased']),
             unnest([diff1, diff2, diff3, diff4])
      FROM ${details_against_report})
WHERE abs(difference) > 0.1
