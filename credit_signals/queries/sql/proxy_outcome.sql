SELECT account_id, behavioral_stress_flag,
    (('0x' || md5('default:42:' || account_id)[:8])::BIGINT / 4294967296
     < if(behavioral_stress_flag = 1, 0.15, 0.02))::INT AS proxy_default_flag
FROM ${flagged_sample}
