SELECT publisher_id,
       last(mmp ORDER BY downloads, app_count, latest_install, mmp) AS main_mmp,
       listagg(
           format('{} {}% ({} app{})', mmp, downloads_share_pct, app_count, if(app_count > 1, 's', '')),
           ', ' ORDER BY downloads DESC, mmp
       ) AS mmp_mix,
       count(mmp) AS current_mmp_count
FROM {{vendor_share}}
GROUP BY ALL
