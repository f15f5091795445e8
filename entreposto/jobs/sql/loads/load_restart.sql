SELECT unnest(['resumed', 'repeated']) AS fase, *, 0::BIGINT AS duplicadas FROM initial_load
