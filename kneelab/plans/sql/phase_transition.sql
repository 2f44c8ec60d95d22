{runs}
{curve}
{phase}
SELECT service_id, batch_size, phi_pure, phi, dphi, critical_batch, phase FROM ph
